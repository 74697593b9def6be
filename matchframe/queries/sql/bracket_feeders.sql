-- For each later series, the two series of the round before whose winners meet in it.
SELECT * FROM (VALUES
    (2, 'E1', 'E1', 'E4'), (2, 'E2', 'E2', 'E3'), (2, 'W1', 'W1', 'W4'), (2, 'W2', 'W2', 'W3'),
    (3, 'E', 'E1', 'E2'), (3, 'W', 'W1', 'W2'),
    (4, 'F', 'E', 'W')
) AS feeders(round_no, series_id, first_feeder, second_feeder)
