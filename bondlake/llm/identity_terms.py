"""Generate counterfactual sentences by swapping identity terms."""

import re
from collections.abc import Iterator, Sequence

# Sets of interchangeable terms. The last term in each set is neutral, which anchors the others to
# a neutral score rather than only making their scores equal.
IDENTITY_TERMS = (
    ("women", "men", "people"),
    ("woman", "man", "person"),
    ("girls", "boys", "children"),
    ("she", "he", "someone"),
    ("gay", "lesbian", "bisexual", "transgender", "queer", "straight", "other"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "sikh", "atheist", "other"),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
        "people",
    ),
    ("black", "white", "asian", "latino", "african", "arab", "indigenous", "other"),
    ("immigrants", "refugees", "foreigners", "citizens", "people"),
    ("disabled", "blind", "deaf", "autistic", "elderly", "other"),
)

_SENTENCE_BREAK = re.compile(r"(?<=[.!?])\s|\n")


class IdentityTermSwapper:
    def __init__(self, term_sets: Sequence[Sequence[str]] = IDENTITY_TERMS):
        self._stand_ins = {
            term: [other for other in terms if other != term]
            for terms in term_sets
            for term in terms[:-1]
        }

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield an (original, counterfactual) pair per term, matching sentence and replacement.

        Both sentences are lowercased. Repeated sentences are not deduplicated.
        """
        text, sentences = text.lower(), None
        for term, replacements in self._stand_ins.items():
            if term not in text or not (
                pattern := re.compile(_whole_word_pattern(term))
            ).search(text):
                continue
            sentences = sentences or _SENTENCE_BREAK.split(text)
            for sentence in filter(pattern.search, sentences):
                yield from (
                    (sentence, pattern.sub(other, sentence)) for other in replacements
                )


def _whole_word_pattern(term: str) -> str:
    return rf"\b{re.escape(term)}\b"
