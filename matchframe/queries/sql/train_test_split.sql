-- Each completed game's bucket, side of the split and fold.
-- uses: clean_schedule
SELECT
    game_id,
    (('0x' || md5('42:' || game_id)[1:8])::BIGINT % 100)::INT AS bucket,
    if(bucket < 20, 'test', 'train') AS split,
    if(bucket < 20, NULL, bucket % 5) AS fold
FROM clean_schedule
