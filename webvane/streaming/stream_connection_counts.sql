SELECT * FROM country_connections
