-- Every arrival within the calendar, once for its week and once for its month.
-- uses: arrivals, calendar
SELECT entry_port, period, date_trunc(period, date)::DATE AS period_start
FROM (
    SELECT *, unnest(['week', 'month']) AS period FROM arrivals JOIN calendar ON arrival_date = date
)
