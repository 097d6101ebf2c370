SELECT t.*, p.Borough AS PU_Borough, p.Zone AS PU_Zone, d.Borough AS DO_Borough, d.Zone AS DO_Zone
FROM trips t
LEFT JOIN taxi_zones p ON t.PULocationID = p.LocationID
LEFT JOIN taxi_zones d ON t.DOLocationID = d.LocationID
