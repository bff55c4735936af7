SELECT * FROM common_ticks
