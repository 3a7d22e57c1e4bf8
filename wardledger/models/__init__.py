"""Models trained on billing data: return visits, underpayment, demand, segmentation and outlier detection."""
