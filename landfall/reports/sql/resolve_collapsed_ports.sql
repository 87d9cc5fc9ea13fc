-- uses: arrivals, port_labels
WITH RECURSIVE walk AS (
    SELECT code AS port_code, code, label, status, [code] AS visited FROM port_labels
    UNION ALL
    SELECT port_code, next.code, next.label, next.status, list_append(visited, next.code)
    FROM walk JOIN port_labels next ON starts_with(walk.label, 'Collapsed (' || next.code || ')')
        OR starts_with(walk.label || ',', 'Collapsed into ' || next.code || ',')
    WHERE walk.status = 'collapsed' AND NOT list_contains(visited, next.code)
), resolved AS (
    SELECT
        p.code AS port_code,
        w.code AS final_code,
        (len(visited) - 1)::INTEGER AS hops,
        (SELECT count(*) FROM arrivals WHERE entry_port = p.code) AS n_arrivals
    FROM port_labels p LEFT JOIN walk w ON w.port_code = p.code AND w.status <> 'collapsed'
)
SELECT
    *,
    (SELECT sum(n_arrivals)::BIGINT FROM resolved WHERE final_code = r.final_code)
        AS n_final_arrivals
FROM resolved r
