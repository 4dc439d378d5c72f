"""Price statistics and models that find, impute or flag values before they are loaded."""
