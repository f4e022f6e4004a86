"""End-to-end jobs that read datasets by path, chain operators and models, and write their outputs.

Rerunning any job, including after an interruption, overwrites its previous outputs.
"""
