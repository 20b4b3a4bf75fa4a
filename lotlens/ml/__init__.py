"""Training, scoring and evaluation of the retest and pattern models. All training is distributed.

Each example row has an integer `id`, a `features` array and, where known, a `label`.
"""
