SELECT * FROM filter_time_range
WHERE abs(lat - 55.225e0) <= 92.6e0 / 111.32e0
  AND abs(lon - 14.245e0) <= 92.6e0 / (111.32e0 * cos(radians(55.225e0)))
