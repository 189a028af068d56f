SELECT floor((lat - 55.225e0) / 0.01e0)::INTEGER AS cell_lat,
       floor((lon - 14.245e0) / 0.01e0)::INTEGER AS cell_lon,
       count(*) AS n_fixes, count(DISTINCT mmsi) AS n_vessels,
       count(*) FILTER (speed_band = 'blue') AS n_blue,
       count(*) FILTER (speed_band = 'darkblue') AS n_darkblue,
       count(*) FILTER (speed_band = 'red') AS n_red,
       count(*) FILTER (speed_band = 'orange') AS n_orange,
       count(*) FILTER (speed_band = 'yellow') AS n_yellow,
       count(*) FILTER (speed_band = 'green') AS n_green
FROM labelled_fixes
GROUP BY ALL
