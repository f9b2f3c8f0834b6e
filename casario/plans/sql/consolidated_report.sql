SELECT *, 'Indicador A' AS secao FROM ${delivery_efficiency}
UNION ALL BY NAME
SELECT *, 'Indicador B - Top 10 Municípios' AS secao FROM ${top_municipalities}
UNION ALL BY NAME
SELECT *, 'Indicador B - Modalidade' AS secao FROM ${investment_by_modality}
UNION ALL BY NAME
SELECT *, 'Indicador C' AS secao FROM ${deficit_coverage}
UNION ALL BY NAME
SELECT *, 'Indicador D' AS secao FROM ${project_risk}
