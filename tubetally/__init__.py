"""tubetally: count objects in large image collections and image streams with Spark.

The library turns the data work around detection and segmentation models into
Spark DataFrame jobs: listing and pairing image/label files, decoding rasters,
filtering, suppressing and merging boxes, fusing detector and segmenter counts,
measuring accuracy against ground truth and summarising training logs. The same
transforms run over static tables and over Structured Streaming sources.

Modules:

* ``sources``   readers and writers (tables, image listings, labels, COCO, requests)
* ``functions`` column expressions and per-image pixel helpers
* ``operators`` DataFrame -> DataFrame operators
* ``plans``     end-to-end jobs composed from operators
* ``streaming`` the streaming request counter
* ``jobs``      every job as a function of (spark, tables_dir)
"""

__version__ = "0.1.0"
