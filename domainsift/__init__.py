"""domainsift: Spark jobs that turn raw domain-threat data into training tables and reports.

Domain lists, RDAP registration records, DNS records and IP-geolocation records go in;
clean, labelled, reproducibly sampled training tables, vocabularies and encodings,
MLlib classifiers, evaluation metrics, attributions and run comparisons come out.
Every operator is a plain ``DataFrame -> DataFrame`` (or ``Column -> Column``) function.
"""

__version__ = "0.1.0"
