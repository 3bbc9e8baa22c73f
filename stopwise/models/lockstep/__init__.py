"""Synchronous data-parallel training of models that update from aggregates over all rows.

Rows are stored in blocks that stay on their executors. In each step, every model issues a request,
every task aggregates its blocks for all requests in one pass, and every model updates from the sum
of its partial aggregates. Request and aggregate sizes depend only on the model. Models with
different shapes and step counts share the steps, and each drops out once it has finished.

A step is one Spark job whose results are merged by tree reduction (`passes.py`). When job startup
would take longer than the step itself, a single barrier stage runs many steps (`gang.py`). Both
modes execute the same steps and produce the same models.
"""
