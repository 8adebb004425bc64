"""Jobs over the stored tables, one module per data area.

Each public job takes ``(spark, data_dir)`` (plus optional parameters and
output folders) and returns a DataFrame: ``logs``, ``files``, ``dimension``,
``orders``, ``reviews``, ``review_model``, ``screenings``, ``images`` and
``image_pixels``.
"""
