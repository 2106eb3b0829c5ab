-- The terms that all changes together leave in force.
WITH changes AS {{supplier_change_archive}}
SELECT * FROM {{supplier_terms}}
