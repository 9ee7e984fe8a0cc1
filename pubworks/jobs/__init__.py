"""Entry points that read their inputs from paths and write their results to an output folder."""
