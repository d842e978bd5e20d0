"""Small MLlib models for catalog maintenance.

Each ``run`` function trains a model, scores every row, and writes two artifacts to its output directory:
the ``model``, which later runs can read with ``PipelineModel.load``, and its ``metrics`` on held-out rows.
"""
