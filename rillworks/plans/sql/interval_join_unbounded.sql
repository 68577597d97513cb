SELECT * EXCLUDE (late) FROM pairs
