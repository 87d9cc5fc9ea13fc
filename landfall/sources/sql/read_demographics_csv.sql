-- uses: city_records
SELECT * FROM city_records WHERE file_name IS NOT NULL
