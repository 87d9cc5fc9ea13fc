"""Labelled examples for bootstrapping the models when a team has no labels of its own yet.

All examples are synthetic and generated from a seed. None is a real credential, person or site.
"""
