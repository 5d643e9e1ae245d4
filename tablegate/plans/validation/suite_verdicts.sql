-- Verdicts from the table tallies (rule, severity, total, failed, figure, minimum), which the enclosing query
-- defines. A rule observes its figure if it has one, else its share of good rows.
SELECT rule, severity,
    CASE WHEN coalesce(observed >= minimum, failed = 0) THEN 'PASS' ELSE 'FAIL' END AS status,
    failed::BIGINT AS failed_rows, observed
FROM (
    SELECT *, coalesce(figure, if(total = 0, 0, round_even(1e6 * (total - failed) / total, 0) / 1e6))::DOUBLE
        AS observed
    FROM tallies
)
