SELECT
    Customer_ID,
    CASE WHEN regexp_full_match(replace(Age, '_', ''), '[+-]?\d+') THEN TRY_CAST(replace(Age, '_', '') AS INTEGER) END AS Age,
    CASE WHEN regexp_full_match(SSN, '\d{3}-\d{2}-\d{4}') THEN SSN ELSE 'Unknown' END AS SSN,
    CASE WHEN Occupation = '_______' THEN 'Unemployed' ELSE Occupation END AS Occupation
FROM features_attributes
