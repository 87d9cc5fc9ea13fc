-- Extract rows and feed rows side by side, raw columns kept, with the arrivals table's columns.
SELECT
    * REPLACE (nullif(gender, '') AS gender, nullif(airline, '') AS airline),
    TRY_CAST(floor(cicid) AS BIGINT) AS immi_id,
    TRY_CAST(floor(i94res) AS INTEGER) AS residency,
    nullif(i94port, '') AS entry_port,
    CASE WHEN floor(arrdate) BETWEEN -715509 AND 2936549
        THEN DATE '1960-01-01' + TRY_CAST(floor(arrdate) AS INTEGER) END AS arrival_date,
    TRY_CAST(floor(i94mode) AS INTEGER) AS transportation,
    nullif(i94addr, '') AS arrival_state,
    CASE WHEN depdate IS NULL OR isnan(depdate) THEN DATE '1960-01-01'
        WHEN floor(depdate) BETWEEN -715509 AND 2936549
        THEN DATE '1960-01-01' + TRY_CAST(floor(depdate) AS INTEGER) END AS departure_date,
    TRY_CAST(floor(i94bir) AS INTEGER) AS age,
    TRY_CAST(floor(i94visa) AS INTEGER) AS travel_purpose,
    TRY_CAST(floor(biryear) AS INTEGER) AS birth_year,
    nullif(fltno, '') AS flight_number,
    nullif(visatype, '') AS visa_type,
    TRY_CAST(floor(i94yr) AS INTEGER) AS file_year,
    TRY_CAST(floor(i94mon) AS INTEGER) AS file_month,
    TRY_CAST(floor(admnum) AS BIGINT) AS admission_no,
    CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}') AND dtadfile NOT LIKE '0000%'
        THEN try_strptime(dtadfile, '%Y%m%d')::DATE END AS filed_date,
    CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') AND dtaddto NOT LIKE '%0000'
        THEN try_strptime(dtaddto, '%m%d%Y')::DATE END AS admitted_until,
    coalesce(departure_date <> DATE '1960-01-01', false) AS departed,
    {
        immi_id: immi_id, residency: residency, entry_port: entry_port, arrival_date: arrival_date,
        transportation: transportation, arrival_state: arrival_state,
        departure_date: departure_date, age: age, travel_purpose: travel_purpose,
        birth_year: birth_year, gender: nullif(gender, ''), airline: nullif(airline, ''),
        flight_number: flight_number, visa_type: visa_type
    } AS arrival
FROM (SELECT * FROM arrivals_raw UNION ALL BY NAME SELECT * FROM arrivals_feed)
