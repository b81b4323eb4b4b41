SELECT product, uf, year, volume, if(population > 0, 1000 * volume / population, NULL) AS litres_per_person,
       1000 * sum(volume) OVER (PARTITION BY product, year)
            / (SELECT sum(population) FROM states HAVING sum(population) > 0) AS country_litres_per_person
FROM (SELECT product, uf, year, sum(volume) AS volume FROM oil_values WHERE unit = 'm3' GROUP BY ALL)
JOIN states ON estado = uf
