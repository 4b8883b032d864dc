SELECT tipo, total_registros, media_pucompramanha, media_taxacompra
FROM $gold_build
ORDER BY media_pucompramanha DESC, tipo NULLS FIRST
