"""Customer identity resolution, reseller detection and segmentation."""
