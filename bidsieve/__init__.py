"""Screen public contracts for procurement risk on Apache Spark."""

from bidsieve.config import DEFAULTS, Settings
from bidsieve.jobs.analysis import run_analysis
from bidsieve.jobs.audit import audit_folder
from bidsieve.jobs.uploads import analyze_uploads
from bidsieve.operators.cleaning import clean_contracts, validate_contracts
from bidsieve.plans.features import contract_features
from bidsieve.plans.scoring import score_by_rules, score_contracts
from bidsieve.plans.text_report import risk_report
from bidsieve.schema import MissingColumnsError
from bidsieve.session import session_builder
from bidsieve.sources.csv_files import MalformedCsvError, load_contracts, read_contracts

__all__ = [
    "DEFAULTS",
    "MalformedCsvError",
    "MissingColumnsError",
    "Settings",
    "analyze_uploads",
    "audit_folder",
    "clean_contracts",
    "contract_features",
    "load_contracts",
    "read_contracts",
    "risk_report",
    "run_analysis",
    "score_by_rules",
    "score_contracts",
    "session_builder",
    "validate_contracts",
]
