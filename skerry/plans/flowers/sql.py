"""Class weights in DuckDB SQL over ``flowers``."""

CLASS_WEIGHTS = """
SELECT flower_id, species,
       count(*) OVER () / (count(DISTINCT species) OVER () * count(*) OVER (PARTITION BY species)) AS weight
FROM flowers WHERE species IS NOT NULL
"""
