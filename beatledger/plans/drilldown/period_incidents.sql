SELECT * FROM incidents_2020s
