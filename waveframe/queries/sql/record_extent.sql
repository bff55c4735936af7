SELECT * FROM extents
