-- The names of the eight dimensions, with the widths of their descriptions.
SELECT *
FROM (
    VALUES ('department', 50), ('position', 50), ('marital_status', 15), ('shift', 15),
           ('race', 50), ('situation', 50), ('citizenship', 50), ('contract_type', 50)
) AS listed (dimension, width)
