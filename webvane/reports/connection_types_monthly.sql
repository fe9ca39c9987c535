SELECT month, name, counts FROM country_connections WHERE country = 'xa'
