FROM $gold_build
