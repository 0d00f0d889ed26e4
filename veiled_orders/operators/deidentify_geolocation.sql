SELECT CAST(CASE WHEN geolocation_lat < 0 THEN ceil(geolocation_lat * 10) ELSE floor(geolocation_lat * 10) END / 10
            AS DECIMAL(4, 1)) AS geolocation_lat,
       CAST(CASE WHEN geolocation_lng < 0 THEN ceil(geolocation_lng * 10) ELSE floor(geolocation_lng * 10) END / 10
            AS DECIMAL(4, 1)) AS geolocation_lng,
       geolocation_city,
       geolocation_state
FROM geolocation
