FROM observed_versions
