"""growthlens: growth and revenue analytics for a consumer-finance app, on Spark.

The package turns raw app documents, analytics events, ledger entries and
advertising data into the reports a growth team reads every day: customer
profiles, a reconciled and priced transaction ledger, onboarding funnels,
time to first deposit, cohort retention and cost per install.

Every model is a function from DataFrames to a DataFrame, so Catalyst plans
the whole chain; ``growthlens.jobs`` holds runners that read the input
tables from a folder and call the models.
"""

__version__ = "0.1.0"
