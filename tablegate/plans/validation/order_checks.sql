-- One row per raw order row and standard rule.
FROM {{order_flags}}
    UNPIVOT (broken FOR rule IN (COLUMNS('_(not_null|unique|integrity|domain|positive|completeness)$')))
JOIN {{order_rules}} USING (rule)
