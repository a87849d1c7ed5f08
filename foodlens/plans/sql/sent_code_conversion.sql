SELECT d.code_raw,
       coalesce(c.iso3, upper(trim(d.code_raw))) AS iso3,
       coalesce(c.name_short, upper(trim(d.code_raw))) AS name_short,
       c.continent, c.iso2 IS NOT NULL AS matched
FROM (SELECT DISTINCT country AS code_raw FROM analysis_records) d
LEFT JOIN country_codes c ON c.iso2 = upper(trim(d.code_raw))
