"""Preparing training data for language models: one module per operator.

Every operator takes DataFrames and returns DataFrames, works on whole texts and whole
tables, and keeps working memory bounded.  Steps that numpy does faster than Spark's own
expressions run on Arrow batches inside Spark tasks; grouping, joining and sorting across
rows is Spark's.  Intermediate tables go to the cluster's shared ``spark.checkpoint.dir``,
so a lost executor costs only its own tasks.

* ``neighbours``       -- approximate nearest neighbours by cross-polytope hashing
* ``quality``          -- text quality by nearest-neighbour voting over latent-semantic vectors
* ``language``         -- language identification with string kernels
* ``warc``             -- writing and reading web archives
* ``extraction``       -- main text of HTML pages
* ``packing``          -- packing token sequences into fixed-length rows
* ``token_counts``     -- token counts with a persistent cache
* ``fuzzy_lines``      -- removing near-duplicate lines
* ``similarity_join``  -- documents linked by shared five-word shingles
* ``decontamination``  -- finding benchmark questions in documents, reworded values included
* ``divergence``       -- how the vocabularies of sources differ
* ``toxicity``         -- toxic texts, found without minding which identities they mention
* ``periodic_runs``    -- stretches of words that repeat themselves
"""
