"""Classification of three plant species from four measurements."""

from modelyard.plans.specimens.classification import (
    anova_f_scores,
    kernel_svm_classifier,
    specimen_multiclass_report,
    specimen_softmax_coefficients,
)

__all__ = [
    "anova_f_scores",
    "kernel_svm_classifier",
    "specimen_multiclass_report",
    "specimen_softmax_coefficients",
]
