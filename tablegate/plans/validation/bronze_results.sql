-- Every rule of the rule table, evaluated on the raw layer.
WITH cells AS MATERIALIZED {{bronze_cells}}, suite_rules AS (FROM quality_rules)
FROM {{rule_results}}
