-- One row per staged row and dimension.
SELECT row_id, has_department, unnest(named, recursive := true) FROM staged
