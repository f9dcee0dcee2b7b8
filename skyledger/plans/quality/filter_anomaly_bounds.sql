SELECT * FROM observations
WHERE temperature_celsius BETWEEN 0.7 AND 44.7 AND humidity BETWEEN 0 AND 100 AND pressure_mb BETWEEN 998 AND 1030
  AND wind_kph BETWEEN 0 AND 35.25 AND precip_mm BETWEEN 0 AND 50 AND uv_index BETWEEN 0 AND 14.7
