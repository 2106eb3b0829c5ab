-- The chosen model of every item.
WITH fitted_points AS {{response_points}}
SELECT * FROM {{chosen_ridge_models}}
