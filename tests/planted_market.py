"""Synthetic market data with a known structure for the models to recover, plus anomalous quotes.

Rates follow a drifting yield curve plus daily noise. Some initial prices are off by a few percent,
with a higher error rate for certain bonds, and are corrected an hour later.
"""

import math
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from bondlake.schema import BRONZE_SCHEMA, FIELDS
from tests.support import millis, record

FIRST_DAY = date(2025, 10, 1)
TERM_DAYS = [60, 400, 700, 1100, 1700, 2500, 3400, 5000, 7000, 10_000]


def write_synthetic_market(output_dir: Path, seed: int = 11) -> Path:
    rng = random.Random(seed)
    records = []
    for family, level in (("ipca", 6.0), ("pre", 11.0)):
        slope = -1.0
        for day in range(120):
            level = level + rng.gauss(0, 0.02)
            slope = slope + rng.gauss(0, 0.02)
            for bond_index, term in enumerate(TERM_DAYS * 2):
                rate = level + slope * math.exp(-term / 900) + rng.gauss(0, 0.1)
                quote = record(
                    family=family,
                    tipo=f"Papel {bond_index}",
                    data_vencimento=millis(FIRST_DAY + timedelta(term)),
                    data_base=millis(FIRST_DAY + timedelta(day)),
                    compramanha=rate,
                    pucompramanha=1000 - rate,
                    puvendamanha=998 - rate,
                )
                records += _generate_quote_versions(
                    rng, quote, error_rate=0.02 + 0.1 * (bond_index % 3 == 0)
                )
    rows = [{**row, "seq": seq} for seq, row in enumerate(records)]
    table = pa.Table.from_pylist(rows, to_arrow_schema(BRONZE_SCHEMA))
    pq.write_table(table, output_dir / "bronze_quotes.parquet")
    return output_dir


def _generate_quote_versions(
    rng: random.Random, quote: dict, error_rate: float
) -> list[dict]:
    if rng.random() < error_rate:
        incorrect_price = quote["pucompramanha"] * rng.choice([0.97, 1.04])
        return [
            {**quote, "pucompramanha": incorrect_price},
            {**quote, "dt_update": 3_601_000},
        ]
    if rng.random() < 0.04:
        anomalies = [
            {rng.choice(FIELDS): None},
            {"compramanha": math.nan},
            {"pucompramanha": 0.0},
        ]
        return [{**quote, **rng.choice(anomalies)}]
    return [quote] * rng.choice([1, 1, 2])
