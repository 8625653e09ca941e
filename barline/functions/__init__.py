"""Column expressions shared by the operators."""

from barline.functions.columns import clean_method, nan_to_null, path_safe_name, trim_space
from barline.functions.metrics import error_metrics

__all__ = ["clean_method", "error_metrics", "nan_to_null", "path_safe_name", "trim_space"]
