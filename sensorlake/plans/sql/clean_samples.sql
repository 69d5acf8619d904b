-- The samples of the history that pass the quality rule.
SELECT * FROM history WHERE energy_consumption IS NOT NULL AND speed_kmh >= 0
