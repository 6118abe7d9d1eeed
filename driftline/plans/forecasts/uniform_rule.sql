-- An expression over the text column draw_key.
(('0x' || left(md5(draw_key), 13))::BIGINT + 0.5e0) / pow(2, 52)
