-- uses: arrivals
WITH baskets AS (
    SELECT [
        'airline=' || airline, 'arrival_state=' || arrival_state, 'entry_port=' || entry_port,
        'residency=' || residency, 'visa_type=' || visa_type
    ] AS basket, count(*) AS n
    FROM arrivals
    GROUP BY ALL
), itemsets AS (
    SELECT
        [basket[i + 1] FOR i IN range(5) IF (mask >> i) & 1 = 1] AS items, sum(n)::BIGINT AS support
    FROM (SELECT *, unnest(range(1, 32)) AS mask FROM baskets)
    GROUP BY 1
    HAVING 500 * sum(n) >= (SELECT count(*) FROM arrivals)
), rules AS (
    SELECT *, [item FOR item IN items IF item <> consequent] AS given
    FROM (SELECT *, unnest(items) AS consequent FROM itemsets WHERE list_count(items) = len(items))
)
SELECT
    array_to_string(given, ' & ') AS antecedent,
    consequent,
    r.support AS n_arrivals,
    r.support / a.support AS confidence,
    confidence / (c.support / (SELECT count(*) FROM arrivals)) AS lift
FROM rules r
JOIN itemsets a ON a.items = given
JOIN itemsets c ON c.items = [consequent]
WHERE 2 * r.support >= a.support
