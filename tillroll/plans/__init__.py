"""Jobs that read tables by name under a root folder and compose the operators.

Each public function with the signature ``(spark, root)`` runs one named
job over the whole tables under ``root`` and returns its result DataFrame.
"""
