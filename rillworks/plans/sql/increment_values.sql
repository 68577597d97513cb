SELECT val, val::BIGINT + 1 AS next_val FROM region_values
