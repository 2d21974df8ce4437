-- The part of a report's file name that stands for its company.
SELECT company_id, regexp_replace(lower(replace(name, 'İ', 'i_')), '[^\pL\pN_-]', '_', 'g') AS slug FROM companies
