SELECT
    Customer_ID,
    Name,
    Age,
    SSN,
    Occupation,
    snapshot_date
FROM features_attributes
