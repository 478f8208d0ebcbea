"""chipreg: a pet microchip registry built on Spark DataFrames.

The registry holds two core tables, ``microchip`` (one identification chip)
and ``mascota`` (one pet, optionally linked to a chip), plus five small
catalogs (species, breeds, clinic sites, pet and owner first names). Around
them this package provides:

* reports and published views over the linked registry (``plans.reports``,
  ``plans.views``, ``plans.privacy``);
* bulk validation of intake batches and of stored tables (``plans.integrity``,
  ``plans.intake``);
* set-based updates with an audit trail (``plans.changes``, ``plans.attempts``,
  ``plans.maintenance``);
* deterministic bulk generation of registry rows (``plans.generate``);
* profiling and sketch-based estimates (``plans.profiling``, ``plans.estimates``);
* benchmark timing summaries (``plans.benchmark``);
* continuous (Structured Streaming) versions of the loads and audits
  (``streaming``).

Every job takes a Spark session and the folder holding the input tables, and
returns a DataFrame; jobs that write tables say so in their docstrings.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
