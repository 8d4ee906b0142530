-- Every way a slot is coded: (coding, code as text) -> text and descriptions.
SELECT lookup_type AS lk, CAST(code AS VARCHAR) AS k, text AS t,
       CAST(NULL AS VARCHAR) AS rd, CAST(NULL AS VARCHAR) AS gd FROM lookup
UNION ALL
SELECT 'Medical Dictionary', CAST(medcode AS VARCHAR), read_code, "desc", NULL FROM medical
UNION ALL
SELECT 'Product Dictionary', CAST(prodcode AS VARCHAR), gemscriptcode, NULL, productname FROM product
