"""halfstar: star-rating analytics and an additive rating model on Spark.

The package reads rating histories, film catalogues and raw rating drops,
cleans and profiles them, draws repeatable stratified hold-out splits, fits
an interpretable additive model (global mean plus film, user and
user-by-genre effects with shrinkage), scores new ratings, tunes the
shrinkage and reports errors.  Every step is a DataFrame-in, DataFrame-out
function, so Catalyst plans each job and Spark distributes it.

Subpackages:

* ``sources``    - table readers, rating-line and zip-archive parsing, split files
* ``functions``  - reusable column expressions (half-star scale, years, hashes, RMSE)
* ``operators``  - cleaning, splitting, the additive model, evaluation, tuning,
                   profiling, catalogue merges and sketches
* ``plans``      - the named jobs, each a function of ``(spark, data_dir)``
* ``streaming``  - Structured Streaming versions of ingest, dedupe and refresh
"""

__version__ = "0.1.0"
