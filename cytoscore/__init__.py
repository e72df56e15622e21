"""Profile, classify and monitor labelled measurement tables with Apache Spark."""

from cytoscore.spec import ASSAY_SPEC, BIOPSY_SPEC, FORM_SPEC, Settings, TableSpec

__all__ = ["ASSAY_SPEC", "BIOPSY_SPEC", "FORM_SPEC", "Settings", "TableSpec"]
