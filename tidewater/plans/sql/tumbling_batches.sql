-- Every input row's 3 s micro-batch and its bounds.
SELECT line_id, epoch_us(arrived_at) // 3000000 AS batch_id,
       make_timestamp((epoch_us(arrived_at) // 3000000) * 3000000) AS batch_start,
       make_timestamp((epoch_us(arrived_at) // 3000000 + 1) * 3000000) AS batch_end
FROM line_feed
