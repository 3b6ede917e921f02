-- Approved sales missing a method, brand or instalments, or with an unknown brand.
WITH f AS (
  SELECT source_file, sale_id, list_filter([
    CASE WHEN method_text IS NULL THEN 'method' END,
    CASE WHEN brand IS NULL THEN 'brand' END,
    CASE WHEN instalments_text IS NULL OR instalments_text = '' THEN 'instalments' END,
    CASE WHEN brand IS NOT NULL AND NOT list_contains(['MASTERCARD', 'VISA', 'ELO', 'AMEX'], brand) THEN 'brand_unknown' END], lambda x: x IS NOT NULL) AS reasons
  FROM portal_sales WHERE status = 'Aprovada')
SELECT source_file, sale_id, reasons FROM f WHERE len(reasons) > 0
