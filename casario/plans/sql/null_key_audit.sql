SELECT * FROM ${quality_log} WHERE regra = 'nulo'
