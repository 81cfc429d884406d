"""DataFrame-to-DataFrame transformations.

Operators expect missing numeric values to be null, never NaN. The readers in `acequia.sources` guarantee
this; pass any other DataFrame through `frames.nullify_non_finite` first.
"""
