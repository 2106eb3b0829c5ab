-- Leave-one-out errors by refitting.
WITH fitted_points AS {{response_points}}
SELECT * FROM {{left_out_errors}}
