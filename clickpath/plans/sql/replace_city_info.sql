SELECT DISTINCT * FROM city_info
