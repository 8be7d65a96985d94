SELECT title, film_id, poster, synopsis,
       coalesce(greatest(strlen(title), octet_length(poster), strlen(synopsis)) > 32767, false) AS oversize
FROM films
