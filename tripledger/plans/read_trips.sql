SELECT data_inicio, categoria, local_inicio, local_fim, proposito, distancia
FROM trips_raw
